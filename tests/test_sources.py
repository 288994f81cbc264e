import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from paychron.schemas import LONG, MESSAGES, build_schema
from paychron.sources import writing
from paychron.sources.batch_table import BatchTable, Journal
from paychron.sources.logs import KafkaLog, from_kafka, get_starting_offsets, to_kafka
from paychron.sources.workspace import materialize, scratch_scope, get_shared_root
from tests.support import collect_tuples

ID_SCHEMA = build_schema(id=LONG)


def test_replayed_batch_keeps_first_write(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "numbers"), ID_SCHEMA)
    assert table.read().isEmpty()
    for batch_id, row_id in [(2, 20), (10, 100), (2, 21)]:
        table.write(spark.range(row_id, row_id + 1), batch_id)
    assert collect_tuples(table.read(), "batch_id", "id") == [(2, 20), (10, 100)]
    latest_batches = [
        collect_tuples(table.read_last(before), "id") for before in (None, 10, 2)
    ]
    assert latest_batches == [[(100,)], [(20,)], []]


def test_batch_metadata_is_written_once_and_readable_as_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "notes"), ID_SCHEMA, "json")
    assert table.last_note() == {}
    for batch_id, row_id in [(1, 10), (4, 40), (4, 41)]:
        table.write_note({"id": row_id}, batch_id)
    assert [table.last_note(before) for before in (None, 4)] == [{"id": 40}, {"id": 10}]
    assert collect_tuples(table.read(), "batch_id", "id") == [(1, 10), (4, 40)]


def test_journal_prunes_only_its_own_old_entries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Journal, "KEPT_ENTRIES", 2)
    Journal(spark, str(tmp_path), ID_SCHEMA).write(spark.range(1), 0)
    restarted_journal = Journal(spark, str(tmp_path), ID_SCHEMA)
    for batch_id in range(5):
        restarted_journal.write(spark.range(1), batch_id)
    assert collect_tuples(restarted_journal.read(), "batch_id") == [(0,), (3,), (4,)]


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        (inner_file,) = writing.run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert inner_file.exists()
    assert outer_file.exists()
    assert not inner_file.exists()


def test_shared_root_never_falls_back_to_local_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///x"}
    )
    assert get_shared_root(configured_session) == "hdfs:///x"


def test_write_is_attempted_five_times_with_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(writing, "time", SimpleNamespace(sleep=delays.append))
    with pytest.raises(ZeroDivisionError):
        writing.RetryPolicy().run(lambda: 1 / 0)
    assert delays == [0.2, 0.4, 0.8, 1.6]


def test_kafka_records_map_to_messages_and_back(spark):
    records_df = spark.range(1).selectExpr(
        "binary(NULL) AS key",
        "binary('{\"имя\": 1}') AS value",
        "3 AS partition",
        "id + 7 AS offset",
        "timestamp_seconds(0) AS timestamp",
    )
    messages_df = from_kafka(records_df).drop("appended_at")
    assert messages_df.schema.simpleString() == MESSAGES.simpleString()
    key, value = to_kafka(messages_df.drop("arrived_at"), key="log_offset").first()
    assert key == "7"
    assert json.loads(value) == {
        "log_partition": 3,
        "log_offset": 7,
        "message_key": None,
        "payload": '{"имя": 1}',
    }


def test_starting_offsets_resume_after_last_offsets_read_by_rebuild(spark, tmp_path):
    root = str(tmp_path)
    assert get_starting_offsets(spark, root, "topic", "earliest") == "earliest"
    with pytest.raises(ValueError):
        get_starting_offsets(spark, root, "topic", "yesterday")
    columns = ["id % 2 AS log_partition", "id AS log_offset", "now() AS appended_at"]
    KafkaLog("unused").note_as_read(spark.range(5).selectExpr(*columns), root)
    assert json.loads(get_starting_offsets(spark, root, "topic", "latest")) == {
        "topic": {"0": 5, "1": 4}
    }
