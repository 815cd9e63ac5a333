"""Properties that must hold whatever the layout, and the shapes of key plans."""

from collections import Counter


from smogline.functions.timeparse import lookback_cutoff
from smogline.operators.contract import accepted_records
from smogline.operators.landing import silver_rows
from smogline.operators.merge import first_landed
from smogline.plans import landing, responses, serving
from tests.compare import _cell


def rows(df):
    return Counter(tuple(_cell(v) for v in r) for r in df.collect())


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_lookback_cutoff(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = spark.range(1).select(lookback_cutoff("2024-03-20T01:02:03.5Z")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2024-03-13T01:02:03.500000Z"


def test_results_do_not_depend_on_partitioning(spark, sf001):
    saved = spark.read.parquet(f"{sf001}/api_responses.parquet")
    one = rows(accepted_records(saved.coalesce(1)))
    many = rows(accepted_records(saved.repartition(13, "location_id")))
    assert one == many
    files = spark.read.parquet(f"{sf001}/landing_files.parquet")
    assert rows(first_landed(silver_rows(files.coalesce(1)))) == rows(first_landed(silver_rows(files.repartition(7))))


def test_first_landed_keys_are_unique(spark, sf001):
    chosen = landing.dedupe_by_key(spark, sf001)
    assert chosen.count() == chosen.select("location_id", "sensor_id", "timestamp_casted").distinct().count()


def test_newest_rows_is_a_top_n(spark, sf001, capsys):
    text = plan_text(serving.newest_rows(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in text


def test_history_limit_reduces_before_the_shuffle(spark, sf001, capsys):
    for n in (1000, 1001):
        text = plan_text(serving.history_limit(spark, sf001, n), capsys)
        assert text.count("WindowGroupLimit") >= 4 and text.count("_bucket") > 0


def test_lookback_filter_reaches_the_scan(spark, sf001, capsys):
    text = plan_text(serving.lookback_filter(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(utc_timestamp), GreaterThanOrEqual(utc_timestamp" in text


def test_contract_runs_without_python(spark, sf001, capsys):
    text = plan_text(responses.contract_filter(spark, sf001), capsys)
    assert "Python" not in text and "ArrowEval" not in text


def test_per_key_choices_reduce_before_the_shuffle(spark, sf001, capsys):
    text = plan_text(serving.latest_per_sensor(spark, sf001), capsys)
    assert "partial_min" in text


def test_merge_reads_only_gold_keys(spark, sf001, capsys):
    text = plan_text(landing.new_rows_anti_join(spark, sf001), capsys)
    gold_scan = [line for line in text.splitlines() if "ReadSchema" in line and "utc_timestamp:timestamp" in line]
    assert gold_scan and all("measurement_value" not in line for line in gold_scan)
