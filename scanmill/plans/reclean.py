"""Revalidate the dirty folder, typically with relaxed limits, and move records that now pass to the clean folder."""

import json

from pyspark.sql import functions as F

from scanmill.functions.rules import DIRTY, PointRules
from scanmill.operators.messages import is_dead_letter, annotate_messages
from scanmill.sources import storage
from scanmill.sources.batch_folder import Batch
from scanmill.sources.record_folders import RecordFolders

WRITER = "reclean"


def reclean_dirty(folders: RecordFolders, rules: PointRules) -> Batch:
    """Revalidate the dirty records, write them to the clean and dirty folders as one new batch, and return that batch.

    Input batches are archived under ``_recleaned`` in the dirty folder, hidden from readers. Each run records its
    input before writing, so the next call resumes an interrupted run without creating duplicates. The stream cleaner
    can append concurrently.
    """
    archive_dir = f"{folders.dirty.path}/_recleaned"
    run_no = sum(name.endswith(".json") for name in storage.names(archive_dir))
    dirty_batches = folders.dirty.batch_names()
    input_batches = (
        json.loads(storage.read_text(f"{archive_dir}/{run_no}.json")) if run_no else []
    )
    if set(input_batches).isdisjoint(dirty_batches):
        run_no, input_batches = run_no + 1, dirty_batches
        storage.write_text(f"{archive_dir}/{run_no}.json", json.dumps(input_batches))

    batch = Batch(WRITER, run_no)
    if set(input_batches).issubset(dirty_batches):
        annotated = annotate_messages(folders.read(DIRTY, input_batches), rules)
        old_record = F.col("payload")
        new_record = F.col("record")
        folders.append(
            annotated.withColumn(
                "record",
                F.when(is_dead_letter(old_record), old_record).otherwise(new_record),
            ),
            batch,
        )
    for name in set(input_batches).intersection(dirty_batches):
        storage.move(folders.dirty.batch_path(name), f"{archive_dir}/{run_no}/{name}")
    return batch
