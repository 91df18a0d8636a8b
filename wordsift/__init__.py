"""wordsift: word-frequency analytics on large text collections, built on Spark.

The package turns raw text lines into tokens, counts and merges word
frequencies, ranks the words two collections share, audits job runs and
compares result files.  Every operator is a function from DataFrames to a
DataFrame made of Spark's built-in expressions, so Catalyst plans the whole
job and the work runs on the executors.

Layout:

* ``sources``   -- reading the input tables and text files, parsing stop lists
  and saved count tables, writing text outputs.
* ``functions`` -- column expressions shared by the operators (separator
  classes, token arrays, UTF-16 length and order, count-field parsing).
* ``operators`` -- tokenizers, counts, joins, rankings, comparisons, sketches.
* ``plans``     -- end-to-end jobs and the named queries over a table folder.
* ``streaming`` -- Structured Streaming versions of the counting jobs.
"""

__version__ = "0.1.0"
