"""Per-batch sinks and saved positions: retries never double count or lose rows."""

from helpers import raw_log
from gamelens.sources import raw_log as log
from gamelens.streaming.sinks import KeyedUpdateLog, read_batch_folders, write_batch_folder


def test_keyed_update_log_keeps_latest_version_per_key(spark, scratch):
    sink = KeyedUpdateLog(f"{scratch}/kpi", ("k",))
    first = spark.createDataFrame([("a", 1), ("b", 5)], "k string, total long")
    second = spark.createDataFrame([("a", 3)], "k string, total long")
    sink.write_batch(first, 0)
    sink.write_batch(second, 1)
    sink.write_batch(second, 1)          # a retried batch writes the same rows again
    got = {r["k"]: r["total"] for r in sink.latest(spark).collect()}
    assert got == {"a": 3, "b": 5}


def test_batch_folders_read_the_latest_attempt_only(spark, scratch):
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch_folder(rows, f"{scratch}/out", 0)
    write_batch_folder(rows, f"{scratch}/out", 0)
    write_batch_folder(rows.limit(1), f"{scratch}/out", 1)
    assert sorted(r["x"] for r in read_batch_folders(spark, f"{scratch}/out").collect()) == [1, 1, 2]


def test_saved_positions_only_move_forward(spark, scratch):
    first = raw_log(spark, ['{}'] * 3, partition=0)
    assert log.load_positions(spark, f"{scratch}/pos") == {}
    assert log.save_positions(first, f"{scratch}/pos") == {0: 2}
    later = raw_log(spark, ['{}'] * 2, partition=1, start_offset=10)
    assert log.save_positions(later, f"{scratch}/pos") == {0: 2, 1: 11}
    resumed = log.after_positions(raw_log(spark, ['{}'] * 5, partition=0), {0: 2})
    assert [r["msg_offset"] for r in resumed.collect()] == [3, 4]
    assert log.after_positions(first, {}).count() == 0


def test_kafka_options_resume_after_saved_offsets():
    options = log.kafka_options("broker:9092", "events-raw", {0: 5, 3: 9})
    assert options["startingOffsets"] == '{"events-raw": {"0": 6, "3": 10}}'
    assert log.kafka_options("broker:9092", "events-raw", "latest")["startingOffsets"] == "latest"
    unsaved = log.kafka_options("broker:9092", "events-raw", {1: 4}, partitions=[0, 1])
    assert unsaved["startingOffsets"] == '{"events-raw": {"0": -1, "1": 5}}'


def test_stream_resume_keeps_partitions_without_a_saved_position(spark):
    part0 = raw_log(spark, ['{}'] * 4, partition=0)
    part1 = raw_log(spark, ['{}'] * 2, partition=1, start_offset=100)
    both = part0.unionByName(part1)
    kept = {(r["log_partition"], r["msg_offset"]) for r in log.resume_from(both, {0: 1}).collect()}
    assert kept == {(0, 2), (0, 3), (1, 100), (1, 101)}
    assert log.resume_from(both, {}).count() == 6


def test_reads_take_one_snapshot_and_the_batches_after_it(spark, scratch):
    sink = KeyedUpdateLog(f"{scratch}/totals", ("k",), every=3)
    update = lambda *rows: spark.createDataFrame(rows, "k string, total long")
    for number in range(8):
        sink.write_batch(update((f"k{number % 4}", number), ("all", number)), number)
    expected = {"k0": 4, "k1": 5, "k2": 6, "k3": 7, "all": 7}
    assert {r["k"]: r["total"] for r in sink.latest(spark).collect()} == expected
    read = [folder.split("/totals/")[1].split("/attempt")[0] for folder in sink.folders(spark)]
    assert read == ["group=2/snapshot", "group=2/batch=6", "group=2/batch=7"]
    # A retried batch sees the table as it was before its first attempt.
    assert {r["k"]: r["total"] for r in sink.before(spark, 4).collect()} == {"k0": 0, "k1": 1, "k2": 2, "k3": 3, "all": 3}
    assert sink.before(spark, 0) is None


def test_a_stop_while_a_snapshot_is_written_loses_nothing(spark, scratch):
    sink = KeyedUpdateLog(f"{scratch}/totals", ("k",), every=2)
    update = lambda total: spark.createDataFrame([("a", total), (f"only {total}", total)], "k string, total long")
    sink.write_batch(update(0), 0)
    sink.write_batch(update(1), 1)
    # Data files without the mark of a finished write, as a stop leaves them.
    unfinished = spark.createDataFrame([("a", 99, 99, "9")], "k string, total long, batch_id long, attempt string")
    unfinished.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch}/totals/group=1/snapshot/attempt=0")
    assert {r["k"]: r["total"] for r in sink.latest(spark).collect()} == {"a": 1, "only 0": 0, "only 1": 1}
    sink.write_batch(update(2), 2)
    assert {r["k"]: r["total"] for r in sink.latest(spark).collect()} == {"a": 2, "only 0": 0, "only 1": 1, "only 2": 2}
