import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ordercraft.operators.cleaning import parse_order_lines
from ordercraft.operators.validation import validate
from ordercraft.schema import ORDER_LINE_COLUMNS
from ordercraft.streaming import ingest, running

UTC = dt.timezone.utc


def _line(i, order_date="01/05/2026", segment="Consumer", region="East", sales="$10.00"):
    """A made-up raw order line as CSV text."""
    values = {c: f"{c}{i}" for c in ORDER_LINE_COLUMNS}
    values.update(order_date=order_date, segment=segment, region=region, sales=sales, profit="$1.00",
                  quantity="2", discount="10%", row_id=str(i), ship_date="08-Jan-26")
    return ",".join(values[c] for c in ORDER_LINE_COLUMNS)


def _deliver(landing, name, when, lines):
    path = os.path.join(landing, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(",".join(ORDER_LINE_COLUMNS) + "\n" + "\n".join(lines) + "\n")
    stamp = when.timestamp()
    os.utime(path, (stamp, stamp))


def _t(day):
    return dt.datetime(2026, 1, day, 12, tzinfo=UTC)


FIRST = [
    ("landing/a.csv", _t(1), [_line(1), _line(2, segment="VIP"), _line(2, segment="VIP")]),
    ("landing/b.csv", _t(2), [_line(3, order_date="2026-01-05"), _line(4, order_date="03/01/2024", region="West")]),
]
SECOND = [
    ("landing/c.csv", _t(3), [_line(5, region="West", sales="n/a"), _line(6)]),
    ("landing/a.csv", _t(4), [_line(1), _line(2, segment="VIP"), _line(2, segment="VIP")]),
]


def _expected_batch(spark, deliveries):
    """The load rules applied to the counted rows, for comparison."""
    rows = []
    seen = set()
    for name, when, lines in deliveries:
        if name in seen:
            continue
        seen.add(name)
        for text in lines:
            rows.append((name, when, *[None if v == "" else v for v in text.split(",")]))
    schema = "feed_file string, arrived_at timestamp, " + ", ".join(f"{c} string" for c in ORDER_LINE_COLUMNS)
    return validate(parse_order_lines(spark.createDataFrame(rows, schema), keep=("feed_file", "arrived_at")))


def test_ingest_restart_and_redelivery(spark, workdir):
    landing, sinks = f"{workdir}/in", ingest.FeedSinks(f"{workdir}/sink")
    for phase in (FIRST, SECOND):
        for name, when, lines in phase:
            _deliver(landing, name, when, lines)
        q = ingest.start_ingest(spark, landing, sinks, f"{workdir}/ckpt", available_now=True)
        q.awaitTermination()
    got = ingest.ingested_rows(spark, sinks)
    want = _expected_batch(spark, FIRST + SECOND)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    assert got.filter(F.col("feed_file") == "landing/a.csv").count() == 3
    # nothing new: a further run adds nothing
    ingest.start_ingest(spark, landing, sinks, f"{workdir}/ckpt", available_now=True).awaitTermination()
    assert ingest.ingested_rows(spark, sinks).count() == got.count()


def _static_batch(spark, deliveries):
    """One micro-batch as the stream would hand it over, built directly."""
    rows = []
    for name, when, lines in deliveries:
        for text in lines:
            rows.append((*[None if v == "" else v for v in text.split(",")], name, when, f"src/{when.day}/{name}"))
    schema = ", ".join(f"{c} string" for c in ORDER_LINE_COLUMNS) + ", feed_file string, arrived_at timestamp, _source string"
    return spark.createDataFrame(rows, schema)


def test_replayed_batch_and_ledger(spark, workdir):
    sinks = ingest.FeedSinks(f"{workdir}/sink")
    handle = ingest.ingest_batch(sinks)
    batch0 = _static_batch(spark, FIRST)
    handle(batch0, 0)
    first = sorted(ingest.ingested_rows(spark, sinks).collect())
    handle(batch0, 0)  # a replay of the same batch id
    assert sorted(ingest.ingested_rows(spark, sinks).collect()) == first
    # a later batch that re-sends a.csv (twice) and sends c.csv once
    batch1 = _static_batch(spark, SECOND + [("landing/c.csv", _t(5), [_line(9)])])
    handle(batch1, 1)
    rows = ingest.ingested_rows(spark, sinks)
    assert rows.filter(F.col("feed_file") == "landing/a.csv").count() == 3
    c_rows = rows.filter(F.col("feed_file") == "landing/c.csv").select("arrived_at").distinct().collect()
    assert [r[0].replace(tzinfo=None) for r in c_rows] == [_t(3).replace(tzinfo=None)]


@pytest.mark.parametrize("figure", [running.QUALITY_COUNTS, running.MARGIN_BY_REGION, running.MONTHLY_SALES, running.KPI_TOTALS, running.LATE_ROWS])
def test_native_figures_equal_batch(spark, workdir, figure):
    landing, sink = f"{workdir}/in", running.FigureSink(f"{workdir}/sink")
    for phase in (FIRST, SECOND):
        for name, when, lines in phase:
            _deliver(landing, name, when, lines)
        q = running.start_native_figure(spark, figure, landing, sink, f"{workdir}/ckpt", available_now=True)
        q.awaitTermination()
    got = running.current_figure(spark, figure, sink)
    want = figure.present(figure.batch_state(_expected_batch(spark, FIRST + SECOND)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_timer_trigger_processes_waiting_files(spark, workdir):
    landing, sinks = f"{workdir}/in", ingest.FeedSinks(f"{workdir}/sink")
    for name, when, lines in FIRST:
        _deliver(landing, name, when, lines)
    query = ingest.start_ingest(spark, landing, sinks, f"{workdir}/ckpt", processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert ingest.ingested_rows(spark, sinks).count() == sum(len(lines) for _, _, lines in FIRST)


def test_nothing_delivered_yet(spark, workdir):
    total = running.current_figure(spark, running.KPI_TOTALS, running.FigureSink(f"{workdir}/none"))
    assert [tuple(r) for r in total.collect()] == [(0.0, 0.0, 0, 0.0)]
    assert running.current_figure(spark, running.MARGIN_BY_REGION, running.FigureSink(f"{workdir}/none")).count() == 0
    assert ingest.ingested_rows(spark, ingest.FeedSinks(f"{workdir}/none")).count() == 0


def test_names_with_spaces_and_signs_are_kept(spark, workdir):
    landing, sinks = f"{workdir}/in coming", ingest.FeedSinks(f"{workdir}/sink")
    _deliver(landing, "a b+c.csv", _t(1), [_line(1)])
    ingest.start_ingest(spark, landing, sinks, f"{workdir}/ckpt", available_now=True).awaitTermination()
    assert [r[0] for r in ingest.ingested_rows(spark, sinks).select("feed_file").collect()] == ["a b+c.csv"]


def test_state_is_kept_in_few_partitions(spark, workdir):
    _deliver(f"{workdir}/in", *FIRST[0])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    running.start_native_figure(
        spark, running.MONTHLY_SALES, f"{workdir}/in", running.FigureSink(f"{workdir}/sink"), f"{workdir}/ckpt",
        available_now=True, state_partitions=3,
    ).awaitTermination()
    assert sorted(d for d in os.listdir(f"{workdir}/ckpt/state/0") if d.isdigit()) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
