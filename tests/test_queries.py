"""Each query against its reference SQL (DuckDB over the same Parquet tables)."""

import pytest

from civicflow.plans import waitlists
from tests.compare import duck
from tests.conftest import tables_dir

# The odd tables hold prior-feed keys with conflicting measures; these jobs must fail there.
FAILS_ON_CONFLICTING_PRIOR = [waitlists.waitlist_snapshot_delta, waitlists.school_waitlists_publish,
                              waitlists.school_waitlists_rerun]


@pytest.fixture(scope="module")
def con_by_scale():
    return {s: duck(tables_dir(s)) for s in ["sf0.01", "odd"]}


@pytest.mark.parametrize("fn", FAILS_ON_CONFLICTING_PRIOR, ids=[f.__name__ for f in FAILS_ON_CONFLICTING_PRIOR])
def test_conflicting_prior_rows_fail_even_a_count(spark, fn):
    with pytest.raises(Exception, match="conflicting"):
        fn(spark, tables_dir("odd")).count()
