"""Silver merges that stop half-way and are run again, and merges that change nothing."""

from __future__ import annotations

from pathlib import Path

import pytest

from eventlake.plans import silver
from eventlake.plans.silver import SilverTables, merge_bronze
from tests.builders import bronze_frame, bronze_row


def ids_and_logins(df):
    return sorted((r.id, r.actor_login) for r in df.collect())


@pytest.mark.parametrize("first", [True, False])
@pytest.mark.parametrize("stop_at", [1, 2])
def test_a_stopped_merge_can_be_run_again(spark, scratch, monkeypatch, first, stop_at):
    tables = SilverTables(f"{scratch}/silver", f"{scratch}/candidates")
    if not first:
        merge_bronze(spark, bronze_frame(spark, [bronze_row("1", login="old")]), tables)
    batch = bronze_frame(spark, [bronze_row("1", created_at="2024-06-19T00:00:00Z"), bronze_row("2")])
    module, name = (silver.storage, "write_table") if first else (silver, "replace_keys")
    write, calls = getattr(module, name), []

    def stopping(*args, **options):
        calls.append(1)
        if len(calls) == stop_at:
            raise RuntimeError("stopped")
        return write(*args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(module, name, stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            merge_bronze(spark, batch, tables)
    seen = []
    out = merge_bronze(spark, batch, tables, on_change=lambda ids, rows: seen.extend(ids.collect()))
    assert ids_and_logins(out) == [("1", "ada"), ("2", "ada")]
    assert len(seen) == 2  # what follows from silver is told of the whole change again


def test_copies_sent_again_rewrite_nothing(spark, scratch):
    tables = SilverTables(f"{scratch}/silver", f"{scratch}/candidates")
    batch = bronze_frame(spark, [bronze_row("1"), bronze_row("2")])
    merge_bronze(spark, batch, tables)
    before = sorted(Path(scratch).rglob("*.parquet"))
    merge_bronze(spark, batch, tables)
    assert sorted(Path(scratch).rglob("*.parquet")) == before
