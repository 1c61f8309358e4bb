import datetime as dt
from lakeforge.plans import change_feed as C
from lakeforge.plans.bronze import BRONZE_COLUMNS
from tests.support import assert_same


def test_feed_matches_sql(spark, sf):
    assert_same(C.bronze_change_feed(spark, sf), sf, C.BRONZE_CHANGE_FEED_SQL)
