import os

import pytest

from lakeforge.plans import cdc as C
from lakeforge.streaming import topics_to_silver as S
from tests.support import assert_same


def test_snapshot_matches_sql(spark, sf):
    assert_same(S.cdc_topics_to_silver(spark, sf), sf, S.CDC_TOPICS_TO_SILVER_SQL)


def test_documents_match_sql(spark, sf):
    assert_same(C.load_topic_documents(spark, sf), sf, C.LOAD_TOPIC_DOCUMENTS_SQL)
