"""Every query with reference SQL returns the same rows as the SQL, on the small tables and the dirty copy."""

import pytest

from compare import diff
from wordsift.plans import queries as Q
from wordsift.plans import queries_sql as S

NAMES = sorted(
    name
    for name in dir(Q)
    if not name.startswith("_") and callable(getattr(Q, name)) and hasattr(S, name.upper())
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, tables_dir, name, folder):
    path = f"{tables_dir}/{folder}"
    problem = diff(getattr(Q, name)(spark, path), getattr(S, name.upper()), path)
    assert problem is None, problem
