"""Import files that contain one raw request per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugeline.functions.readings import INPUT_ORDER
from gaugeline.operators import request_lines, validation
from gaugeline.sinks.output import JobOutput
from gaugeline.sources.tables import repartition_envelopes
from gaugeline.streaming.runner import MicroBatch, for_each_batch
from gaugeline.workspace import stage


def import_request_lines(
    lines: DataFrame, out: JobOutput, every: str | None = None, bridge_id: int = 0
) -> StreamingQuery:
    """Write each line to ``envelopes`` with a stable id, and its validation result to ``verdicts``.

    Readings from accepted lines go to ``readings``, with that id as their ``batch_id``. All other
    lines, including blank ones, go to ``rejected_lines`` with their errors. Identical lines are
    separate requests. The files do not identify a sender, so all lines get the given ``bridge_id``.

    Each file is read once and must be complete when it appears. Its id range is recorded in
    ``imported_files`` before any id is used, and file names already recorded there are skipped.
    """
    imported_files = out.log("imported_files")
    envelopes = out.log("envelopes")
    imported_files.declare(StructType.fromDDL(request_lines.FILES_SCHEMA))
    verdicts = out.log("verdicts")
    verdicts.declare(StructType.fromDDL(request_lines.VERDICTS_SCHEMA))

    def import_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        numbered_lines = request_lines.add_line_numbers(batch_df)
        run = batch.run
        imported_files.append(
            request_lines.allocate_request_ids(numbered_lines, imported_files.read()),
            run,
        )
        requests = request_lines.lines_to_envelopes(
            numbered_lines, imported_files.read_run(run), bridge_id
        )
        envelopes.complete_run(requests, ["batch_id"], run)

        validated = stage(
            validation.check_envelopes(repartition_envelopes(envelopes.read_run(run)))
        )
        rejected = validation.rejected_envelopes(
            validated, also=["file_name", "line_no"]
        )
        out.log("rejected_lines").complete_run(rejected, ["batch_id"], run)
        out.log("readings").complete_run(
            validation.accepted_readings(validated), INPUT_ORDER, run
        )
        verdicts.complete_run(
            request_lines.classify_lines(validated), ["request_id"], run
        )

    return for_each_batch(lines, out, "import", import_batch, every)
