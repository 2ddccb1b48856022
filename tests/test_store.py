"""Commits are atomic and published versions are immutable."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.metrics import measure_rows_read
from tillhouse import Store, workspace
from tillhouse.plans.keys import last_id
from tillhouse.plans.pricing import product_sales
from tillhouse.schemas import OPERATIONAL
from tillhouse.sources import footers, layout
from tillhouse.sources.constraints import ConstraintError
from tillhouse.sources.store import (
    Append,
    ConcurrentCommitError,
    Merge,
    MissingTableError,
    Replace,
)


def names(spark, min_id, max_id, name_expr, files=1):
    return spark.range(min_id, max_id + 1, numPartitions=files).selectExpr(
        "id", f"{name_expr} AS name"
    )


@pytest.fixture
def blank(spark, tmp_path):
    return Store.open(spark, tmp_path / "a store+100%", create=True)


def test_replace_append_and_merge(spark, blank):
    store = blank.commit({"pet_type": Replace(names(spark, 1, 2, "'a'"))})
    store = store.commit({"pet_type": Append(names(spark, 3, 3, "'b'"))})
    store.commit({"pet_type": Merge(names(spark, 2, 4, "'c'").filter("id != 3"))})
    assert dict(Store.open(spark, blank.location)["pet_type"].collect()) == {
        1: "a",
        2: "c",
        3: "b",
        4: "c",
    }
    assert dict(Store.open(spark, blank.location, version=1)["pet_type"].collect()) == {
        1: "a",
        2: "a",
    }


def test_failed_write_publishes_no_tables(spark, blank):
    store = blank.commit({"pet_type": Replace(names(spark, 1, 1, "'old'"))})
    failing_df = names(spark, 1, 1, "raise_error('disk full')")
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            {
                "pet_type": Replace(names(spark, 1, 1, "'new'")),
                "product_category": Replace(failing_df),
            }
        )
    assert Store.open(spark, blank.location)["pet_type"].collect() == [(1, "old")]


def test_write_conflict_rejects_second_commit(spark, blank):
    blank.commit({"pet_type": Replace(names(spark, 1, 1, "'first'"))})
    with pytest.raises(ConcurrentCommitError):
        blank.commit({"pet_type": Replace(names(spark, 1, 1, "'second'"))})
    assert Store.open(spark, blank.location)["pet_type"].collect() == [(1, "first")]


def test_concurrent_commits_to_different_tables_conflict_only_on_stale_read(
    spark, blank
):
    blank.commit({"pet_type": Replace(names(spark, 1, 1, "'Dog'"))})
    store = blank.commit({"product_category": Replace(names(spark, 1, 1, "'Food'"))})
    assert set(store) == {"pet_type", "product_category"}
    with pytest.raises(ConcurrentCommitError, match="pet_type changed"):
        blank.commit({"pet_type_dim": Replace(blank["pet_type"])})


def test_small_appends_are_compacted_without_rewriting_base_data(
    spark, blank, monkeypatch
):
    monkeypatch.setattr(layout, "FOLDERS_PER_PACK", 3)
    base = store = blank.commit({"pet_type": Replace(names(spark, 0, 9999, "'a'"))})
    for n in range(10_000, 10_004):
        store = store.commit({"pet_type": Append(names(spark, n, n, "'a'"))})
    assert store.paths("pet_type")[:-1] == base.paths("pet_type")
    assert sorted(store["pet_type"].collect()) == [(n, "a") for n in range(10_004)]


def test_open_finds_latest_version(spark, blank):
    store = blank
    for version in range(1, 11):
        store = store.commit({}, {"job": version})
        assert Store.open(spark, blank.location).progress == {"job": version}


def test_merge_rewrites_only_affected_ranges_after_scattered_merge(
    spark, blank, monkeypatch, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(layout, "IDS_PER_RANGE", 1000)
    store = blank.commit(
        {"pet_type": Replace(names(spark, 0, 39_999, "'old'", files=5))}
    )
    before = store.commit(
        {"pet_type": Merge(names(spark, 0, 39_999, "'old'").filter("id % 97 = 0"))}
    )
    after = before.commit({"pet_type": Merge(names(spark, 39_700, 40_001, "'new'"))})
    files = set(before["pet_type"].inputFiles())
    assert (len(files), len(files & set(after["pet_type"].inputFiles()))) == (40, 39)

    monkeypatch.setattr(layout, "IDS_PER_RANGE", 30_000)
    widened = after.commit({"pet_type": Merge(names(spark, -1, 0, "'new'"))})
    assert sorted(widened["pet_type"].collect()) == [
        (n, "old" if 0 < n < 39_700 else "new") for n in range(-1, 40_002)
    ]


def test_max_id_requires_no_scan(spark, blank):
    store = blank.commit({"pet_type": Replace(names(spark, 1, 5, "'a'"))})
    store = store.commit({"pet_type": Append(names(spark, 8, 9, "'b'"))})
    store.commit({"pet_type": Merge(names(spark, 2, 3, "'c'"))})
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    max_id = last_id(Store.open(spark, blank.location), "pet_type")
    assert set(get_job_ids()) <= job_ids_before
    assert spark.range(1).select(max_id).first()[0] == 9


def test_merge_scans_existing_rows_only_once(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    folder = tmp_path / "a store+100%"
    row_count = 2 * layout.MIN_ROWS_PER_FILE
    names(spark, 1, row_count, "'old'").write.parquet(f"{folder}/pet_type.parquet")
    change = {"pet_type": Merge(names(spark, 0, 1, "'new'"))}
    for _ in ("plain", "in ranges"):
        assert (
            measure_rows_read(spark, lambda: Store.open(spark, folder).commit(change))
            < 1.1 * row_count
        )
    merged = Store.open(spark, folder)
    assert dict(merged["pet_type"].groupBy("name").count().collect()) == {
        "new": 2,
        "old": row_count - 1,
    }
    assert merged.highest("pet_type", "id") == row_count


@pytest.mark.parametrize("statistics", [True, False])
@pytest.mark.parametrize(
    "columns, highest",
    [
        (
            {
                "invoice_id": [None, None, 2**63 - 1],
                "product_id": [-4, None, -2],
                "id": [7, 7, 1],
            },
            (7, 0, 2**63 - 1),
        ),
        ({"ID": [1, 2], "invoice_id": [4, 3]}, (2, 0, 4)),
        (
            {
                "id": pa.array([2**31], pa.uint32()),
                "product_id": [3],
                "invoice_id": [4],
            },
            (2**31, 3, 4),
        ),
        (
            dict.fromkeys(["id", "product_id", "invoice_id"], pa.array([], pa.int64())),
            (0, 0, 0),
        ),
    ],
)
def test_max_ids_of_externally_written_files(
    spark, tmp_path, columns, highest, statistics
):
    pq.write_table(
        pa.table(columns),
        tmp_path / "invoice_line.parquet",
        row_group_size=2,
        write_statistics=statistics,
    )
    store = Store.open(spark, tmp_path)
    assert (
        tuple(
            store.highest("invoice_line", column)
            for column in ("id", "product_id", "invoice_id")
        )
        == highest
    )


def test_max_id_falls_back_to_scan_above_row_group_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(footers, "MAX_ROW_GROUPS", 2)
    pq.write_table(
        pa.table({"id": [1, 2, 3]}), tmp_path / "pet_type.parquet", row_group_size=1
    )
    store = Store.open(spark, tmp_path)
    assert (
        measure_rows_read(spark, lambda: store.highest("pet_type", "id"))
        == store.highest("pet_type", "id")
        == 3
    )


@pytest.mark.parametrize(
    "ids, in_place",
    [
        ("id", True),
        ("-id", True),
        ("7L", True),
        ("bigint(NULL)", True),
        ("-id * 1000", False),
    ],
)
def test_write_skips_shuffle_unless_ids_are_scattered(
    spark, tmp_path, configure, ids, in_place
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(layout.MIN_ROWS_PER_FILE, numPartitions=1).selectExpr(
        f"{ids} AS id"
    )
    df.write.parquet(f"{tmp_path}/pet_type.parquet")
    assert (
        layout.should_write_without_shuffle(
            Store.open(spark, tmp_path)["pet_type"], "pet_type"
        )
        == in_place
    )


@pytest.mark.parametrize(
    "change, ids", [(Merge, [7, 7]), (Replace, [7, 7]), (Append, [3]), (Append, [None])]
)
def test_commit_rejects_duplicate_or_null_ids(spark, blank, change, ids):
    store = blank.commit({"pet_type": Replace(names(spark, 2, 4, "'a'"))})
    with pytest.raises(ConstraintError, match="pet_type needs distinct ids"):
        store.commit(
            {
                "pet_type": change(
                    spark.createDataFrame(
                        [(n, "b") for n in ids], OPERATIONAL["pet_type"]
                    )
                )
            }
        )
    assert (
        store.commit({"pet_type": Append(names(spark, 1, 1, "'b'"))}).version
        == store.version + 1
    )


def test_missing_business_table_raises_and_missing_log_is_empty(store, blank):
    partial = blank.commit({"product": Replace(store["product"])})
    with pytest.raises(MissingTableError):
        product_sales(partial)
    assert (
        partial["load_log"].isEmpty()
        and product_sales(partial.create_missing_tables()).isEmpty()
    )


def test_branch_does_not_modify_source(spark, messy_folder, store):
    listing = sorted(Path(messy_folder).rglob("*"))
    store.commit({"bank_accounts": Replace(store["bank_accounts"].limit(1))})
    assert sorted(Path(messy_folder).rglob("*")) == listing
    assert Store.open(spark, messy_folder)["bank_accounts"].count() == 5
    with pytest.raises(FileExistsError):
        store.branch(messy_folder)


def test_missing_tables_are_created_with_their_schemas(spark, blank):
    store = blank.create_missing_tables()
    assert {
        name: spark.read.parquet(*store.paths(name)).schema for name in store
    } == OPERATIONAL
    assert store.create_missing_tables().version == store.version


def test_open_raises_for_location_without_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.open(spark, tmp_path)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (file,) = workspace.pin(spark.range(1, numPartitions=1).limit(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_only_temporary_checkpoints_are_deleted_on_exit(spark):
    retained_df = workspace.pin(spark.range(3))
    with workspace.short_lived_pins(spark):
        files = [
            Path(file.removeprefix("file:"))
            for file in workspace.pin(retained_df).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert retained_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
