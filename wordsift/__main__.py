"""Command-line entry: ``python -m wordsift JOB ARGS...`` (see :mod:`wordsift.plans.jobs`)."""

import sys

from wordsift.plans.jobs import main

sys.exit(main())
