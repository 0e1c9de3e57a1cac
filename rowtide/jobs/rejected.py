"""The rejects table that jobs fill with the records they could not decode."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from rowtide import schemas
from rowtide.plans.capture import ShopCapture
from rowtide.session import run_folder
from rowtide.sinks.logs import append_batch


def write_rejects(capture: ShopCapture, path: str, *entities: schemas.Entity, version: int = 1) -> None:
    """Append the undecodable records (seq, op, after) of the given tables."""
    frames = [capture.rejected(e).select("seq", "op", "after") for e in entities]
    append_batch(reduce(DataFrame.unionByName, frames), path, version)


def with_rejects(capture: ShopCapture, job: str, *entities: schemas.Entity) -> ShopCapture:
    """Write the rejects of one job run to its own folder, and return the capture."""
    write_rejects(capture, f"{run_folder(capture.change_log.sparkSession, job)}/rejects", *entities)
    return capture
