"""Properties: results do not depend on partitioning; cleaning is stable on random text."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import spark_rows
from tests.conftest import data_dir
from tests.rows import table
from tillroll import jobs
from tillroll.operators import cleansing, quality
from tillroll.operators.lineage import stamp_lineage


def test_summary_does_not_depend_on_shuffle_partitions(spark):
    df = jobs.daily_sales_summary_unwritten(spark, data_dir("sf0.01"))
    cols = [c for c in df.columns if c != "_gold_processed_timestamp"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = spark_rows(jobs.daily_sales_summary_unwritten(spark, data_dir("sf0.01")), cols)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = spark_rows(jobs.daily_sales_summary_unwritten(spark, data_dir("sf0.01")), cols)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen


_text = st.text(alphabet=string.ascii_letters + " \t-'éÉß\n" + string.digits, max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.fixed_dictionaries({"first_name": st.none() | _text, "email": st.none() | _text,
                                       "phone": st.none() | _text, "gender": st.none() | _text,
                                       "city": st.none() | _text}), min_size=1, max_size=30))
def test_random_customers_clean_stably_and_split_whole(spark, rows):
    raw = table(spark, "customers", rows)
    once = cleansing.clean_customers(raw)
    assert sorted(once.collect()) == sorted(cleansing.clean_customers(once).collect())
    tagged = quality.clean_and_tag(stamp_lineage(raw, "master_data.customers"), quality.CUSTOMERS)
    valid, rejected = quality.split_valid(tagged), quality.split_rejected(tagged)
    assert valid.count() + rejected.count() == len(rows)
    assert rejected.filter("size(dq_errors) = 0").count() == 0


def test_cluster_conf_sizes_partitions_from_the_largest_shuffle():
    from tillroll.context import cluster_conf
    conf = cluster_conf(5 * 2 ** 40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 20480
    assert cluster_conf(10, 8)["spark.sql.shuffle.partitions"] == "16"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
