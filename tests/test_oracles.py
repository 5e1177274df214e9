"""Batch queries against their expected-result SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from rillet.plans import batch
from rillet.plans import batch_sql as sql

from .conftest import assert_same_rows, duck, duck_rows, spark_rows

CASES = {
    "row_number_by_score": sql.ROW_NUMBER_BY_SCORE,
    "top_k_per_group": sql.TOP_K_PER_GROUP,
    "top3_item_lists": sql.TOP3_ITEM_LISTS,
    "project": sql.PROJECT,
    "computed_column": sql.COMPUTED_COLUMN,
    "filter_compare": sql.FILTER_COMPARE,
    "filter_not_null": sql.FILTER_NOT_NULL,
    "cte_subquery": sql.CTE_SUBQUERY,
    "add_widened": sql.ADD_WIDENED,
    "cast_string": sql.CAST_STRING,
    "print_lines": sql.PRINT_LINES,
    "word_count": sql.WORD_COUNT,
    "top_words": sql.TOP_WORDS,
    "list_agg_values": sql.LIST_AGG_VALUES,
    "codebook_resolve": sql.CODEBOOK_RESOLVE,
    "codebook_conflicts": sql.CODEBOOK_CONFLICTS,
    "lookup_default": sql.LOOKUP_DEFAULT,
    "decoded_value_counts": sql.DECODED_VALUE_COUNTS,
    "insert_by_position": sql.INSERT_BY_POSITION,
    "table_like": sql.TABLE_LIKE,
    "csv_sink": sql.CSV_SINK,
    "topic_offset_gaps": sql.TOPIC_OFFSET_GAPS,
    "approx_top_words": sql.APPROX_TOP_WORDS,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_sql(spark, name, which):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = spark_rows(getattr(batch, name)(spark, tables_dir))
    want = duck_rows(duck(tables_dir), CASES[name])
    assert_same_rows(got, want)
