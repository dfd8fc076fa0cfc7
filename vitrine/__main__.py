"""Run one catalogue job and write its result.

    python -m vitrine models.object_measurements /data/raw /data/out/measurements --master "local[8]"
    spark-submit --py-files vitrine.zip vitrine/__main__.py quality.check_title_length <raw> <out>

The job is named as ``<module>.<function>`` of :mod:`vitrine.plans` (or ``streaming.<function>``);
it receives the session and the folder of raw tables.
"""

from __future__ import annotations

import argparse
import importlib

from vitrine.session import build_session

_MODULES = {"ingest": "vitrine.plans.ingest", "models": "vitrine.plans.models",
            "catalogue": "vitrine.plans.catalogue", "calendar_jobs": "vitrine.plans.calendar_jobs",
            "quality": "vitrine.plans.quality", "streaming": "vitrine.streaming.responses"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. models.object_measurements")
    parser.add_argument("tables", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    module_name, _, function = args.job.partition(".")
    if module_name not in _MODULES or not function:
        parser.error(f"unknown job {args.job!r}; modules: {', '.join(sorted(_MODULES))}")
    job = getattr(importlib.import_module(_MODULES[module_name]), function, None)
    if job is None:
        parser.error(f"no job {function!r} in {module_name}")
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    job(spark, args.tables).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
