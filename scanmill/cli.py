"""The command line: one subcommand per job. The exit status is 0 only if the job succeeded in full."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from scanmill import queries
from scanmill.functions.grid import VOXEL_SIZE
from scanmill.functions.numeric import AXES
from scanmill.functions.rules import DEFAULT_RULES, PointRules
from scanmill.plans.compact import compact_clean
from scanmill.plans.convert import CLOUD, conversion_report, convert_folder
from scanmill.plans.end_to_end import run_all_stages
from scanmill.plans.object_table import build_object_table
from scanmill.plans.publish import PublishPolicy, publish_folder
from scanmill.plans.quarantine import write_clean_and_quarantine
from scanmill.plans.reclean import reclean_dirty
from scanmill.plans.refresh import UploadRefresh
from scanmill.plans.remap import FALLBACK_PROPERTIES, remap_clouds
from scanmill.plans.voxelize import (
    check_input_schema,
    enrich_clean_records,
    profile_lines,
    voxelize_lines,
)
from scanmill.session import build_session
from scanmill.sources.batch_folder import BatchFolder
from scanmill.sources.dataset import HEADER_SCHEMA, POINT_SCHEMA
from scanmill.sources.files import list_files
from scanmill.sources.ply import catalog_clouds
from scanmill.sources.record_folders import RecordFolders
from scanmill.sources.topics import (
    CLEAN_TOPIC,
    DIRTY_TOPIC,
    POINT_TOPIC,
    Broker,
    FolderBroker,
    KafkaBroker,
)
from scanmill.streaming.cleaner import Cleaner
from scanmill.streaming.dedupe import PointDeduplicator
from scanmill.streaming.fleet_quality import FleetQuality
from scanmill.streaming.frame_gate import FrameValidator
from scanmill.streaming.runner import INTERVAL
from scanmill.streaming.sessions import DriveSessions
from scanmill.streaming.timestamp_gate import TimestampValidator
from scanmill.streaming.voxel_map import LiveVoxelMap

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("scanmill").setLevel(logging.INFO)
    return (
        1 if arguments.run(build_session(arguments.master), arguments) is False else 0
    )


def convert(spark: SparkSession, args: Arguments) -> bool:
    """Convert an upload folder of clouds, legends and colour scales to Parquet."""
    outcomes = convert_folder(spark, args.upload_dir, args.output_dir)
    outcomes.filter("error IS NOT NULL").select("file_path", "error").show(
        truncate=False
    )
    return not conversion_report(outcomes).filter("all_clouds_converted").isEmpty()


def catalog(spark: SparkSession, args: Arguments) -> None:
    """Catalogue uploaded clouds from their headers alone."""
    catalog_clouds(CLOUD.select(list_files(spark, args.upload_dir))).write.parquet(
        args.output_dir
    )


def remap(spark: SparkSession, args: Arguments) -> None:
    """Store the points of uploaded clouds that are clean once renamed and re-centred."""
    remap_clouds(
        spark,
        args.upload_dir,
        args.output_dir,
        FALLBACK_PROPERTIES | dict(args.stand_in),
        _rules(args),
    ).show()


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Ingest and clean the clouds uploaded since the last run."""
    UploadRefresh(spark, args.upload_dir, args.lake_dir, _rules(args)).run()


def publish(spark: SparkSession, args: Arguments) -> bool:
    """Publish the rows of a Parquet folder as JSON messages."""
    policy = PublishPolicy(args.row_cap)
    delivery = publish_folder(
        spark, args.parquet_dir, _broker(args), policy, args.recursive, args.outbox
    )
    delivery.report().orderBy("success", "send_order").show(truncate=False)
    print(*delivery.first_errors, sep="\n")
    return delivery.success


def clean(spark: SparkSession, args: Arguments) -> None:
    """Run the stream cleaner."""
    topics = (args.raw_topic, args.clean_topic, args.dirty_topic)
    _run_stream(
        Cleaner(
            spark, _broker(args), args.clean_dir, args.dirty_dir, *topics, _rules(args)
        ),
        args,
    )


def reclean(spark: SparkSession, args: Arguments) -> None:
    """Validate the dirty folder again and move what now passes to the clean folder."""
    reclean_dirty(RecordFolders(spark, args.clean_dir, args.dirty_dir), _rules(args))


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the clean folder into a Parquet table partitioned by day."""
    compact_clean(spark, args.clean_dir, args.output_dir, args.days)


def validate(spark: SparkSession, args: Arguments) -> None:
    """Split a Parquet point table into a clean table and a quarantine."""
    write_clean_and_quarantine(
        spark.read.parquet(args.point_dir), args.output_dir, _rules(args)
    ).groupBy("reason").count().show()


def enrich(spark: SparkSession, args: Arguments) -> None:
    """Derive distances and colours for the clean folder, as input for voxelize."""
    enrich_clean_records(spark, args.clean_dir, args.output_dir)


def profile(spark: SparkSession, args: Arguments) -> None:
    """Show counts and statistics of enriched JSON lines."""
    profile_lines(spark, args.input_path, args.size).show(vertical=True)


def check_schema(spark: SparkSession, args: Arguments) -> bool:
    """Compare the fields that enriched JSON lines really have with those that voxelize needs."""
    fields = check_input_schema(spark, args.input_path)
    fields.orderBy("field_name").show(100, truncate=False)
    return fields.filter("status IN ('missing', 'mistyped')").isEmpty()


def voxelize(spark: SparkSession, args: Arguments) -> None:
    """Downsample enriched JSON lines into a voxel table."""
    if not args.trust_schema:
        check_input_schema(spark, args.input_path)
    voxelize_lines(spark, args.input_path, args.output_dir, args.size)


def objects(spark: SparkSession, args: Arguments) -> None:
    """Clean a Parquet point table and store the objects above the ground with oriented boxes."""
    build_object_table(
        spark.read.parquet(args.point_dir), args.output_dir, _rules(args)
    )


def run_all(spark: SparkSession, args: Arguments) -> bool:
    """Run every stage from an upload folder to the voxel table."""
    policy = PublishPolicy(args.row_cap)
    return run_all_stages(
        spark, args.upload_dir, args.output_dir, policy=policy, rules=_rules(args)
    ).success


def stream_voxels(spark: SparkSession, args: Arguments) -> None:
    """Keep a voxel map up to date from the raw topic."""
    messages = _broker(args).read_stream(spark, args.raw_topic)
    _run_stream(
        LiveVoxelMap(spark, args.output_dir, args.size, _rules(args)), args, messages
    )


def stream_quality(spark: SparkSession, args: Arguments) -> None:
    """Keep counts and rejection reasons per vehicle and window."""
    _run_stream(
        FleetQuality(spark, args.output_dir, rules=_rules(args)),
        args,
        _read_point_stream(spark, args),
    )


def stream_dedupe(spark: SparkSession, args: Arguments) -> None:
    """Store each point of a stream once."""
    _run_stream(
        PointDeduplicator(spark, args.output_dir), args, _read_point_stream(spark, args)
    )


def stream_times(spark: SparkSession, args: Arguments) -> None:
    """Keep points with missing or impossible times out of storage."""
    _run_stream(
        TimestampValidator(spark, args.output_dir, args.quarantine_dir),
        args,
        _read_point_stream(spark, args),
    )


def stream_frames(spark: SparkSession, args: Arguments) -> None:
    """Release the frames that are complete and sound within a minute."""
    gate = FrameValidator(spark, args.output_dir, rules=_rules(args))
    _run_stream(
        gate, args, _read_point_stream(spark, args), _read_header_stream(spark, args)
    )


def stream_sessions(spark: SparkSession, args: Arguments) -> None:
    """Group each vehicle's frames into scanning sessions."""
    _run_stream(
        DriveSessions(spark, args.output_dir), args, _read_header_stream(spark, args)
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a dataset folder."""
    result = _discover_queries()[args.name](spark, args.data_dir)
    if args.output_dir:
        result.write.parquet(args.output_dir)
    else:
        result.show(truncate=False)


def _discover_queries() -> dict[str, Callable]:
    names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if module.name != "shared"
    )
    modules = (importlib.import_module(f"{queries.__name__}.{name}") for name in names)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _rules(args: Arguments) -> PointRules:
    return PointRules(
        *(tuple(getattr(args, name)) for name in (*AXES, "intensity", "classes"))
    )


def _broker(args: Arguments) -> Broker:
    return (
        KafkaBroker(args.kafka, dict(args.kafka_option))
        if args.kafka
        else FolderBroker(args.topics_dir)
    )


def _read_point_stream(spark: SparkSession, args: Arguments):
    return BatchFolder(spark, args.point_dir).read_stream(POINT_SCHEMA)


def _read_header_stream(spark: SparkSession, args: Arguments):
    return BatchFolder(spark, args.header_dir).read_stream(HEADER_SCHEMA)


def _run_stream(job, args: Arguments, *streams) -> None:
    job.start(
        *streams, args.checkpoint, None if args.once else args.interval
    ).awaitTermination()


def _rule_options(parser: Parser) -> None:
    for name in (*AXES, "intensity"):
        limits = getattr(DEFAULT_RULES, name)
        parser.add_argument(
            f"--{name}",
            nargs=2,
            type=float,
            default=limits,
            metavar=("LOW", "HIGH"),
            help=f"default {limits}",
        )
    parser.add_argument(
        "--classes",
        nargs="+",
        type=int,
        default=DEFAULT_RULES.classes,
        help="default 0 to 9",
    )


def _broker_options(parser: Parser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    where.add_argument("--topics-dir", help="a folder that stands in for the broker")
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )


def _stream_options(parser: Parser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="where progress is saved and resumed from"
    )
    parser.add_argument(
        "--interval", default=INTERVAL, help="time between batches; default %(default)s"
    )
    parser.add_argument(
        "--once", action="store_true", help="handle what has arrived, then stop"
    )


def _cap_option(parser: Parser) -> None:
    parser.add_argument(
        "--row-cap",
        type=int,
        default=0,
        help="rows per point file, for a trial run; default all",
    )


def _size_option(parser: Parser) -> None:
    parser.add_argument(
        "--size", type=float, default=VOXEL_SIZE, help="voxel size; default %(default)s"
    )


def _build_parser() -> Parser:
    parser = Parser(
        "scanmill", description="Ingest, clean and analyse vehicle LiDAR point clouds."
    )
    parser.add_argument("--master", help="Spark master URL, if not set by spark-submit")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, paths: str, *options: Callable[[Parser], None]) -> Parser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in paths.split():
            command.add_argument(name)
        for add_options in options:
            add_options(command)
        return command

    add(convert, "upload_dir output_dir")
    add(catalog, "upload_dir output_dir")
    command = add(remap, "upload_dir output_dir", _rule_options)
    command.add_argument(
        "--stand-in",
        nargs=2,
        action="append",
        default=[],
        metavar=("FIELD", "PROPERTY"),
    )
    add(refresh, "upload_dir lake_dir", _rule_options)
    command = add(publish, "parquet_dir", _broker_options, _cap_option)
    command.add_argument("--recursive", action="store_true")
    command.add_argument(
        "--outbox",
        help="keeps what is still to be sent; name it again to send only that",
    )
    command = add(
        clean, "clean_dir dirty_dir", _broker_options, _stream_options, _rule_options
    )
    for option, topic in (
        ("--raw-topic", POINT_TOPIC),
        ("--clean-topic", CLEAN_TOPIC),
        ("--dirty-topic", DIRTY_TOPIC),
    ):
        command.add_argument(option, default=topic, help="default %(default)s")
    add(reclean, "clean_dir dirty_dir", _rule_options)
    add(compact, "clean_dir output_dir").add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="default all"
    )
    add(validate, "point_dir output_dir", _rule_options)
    add(enrich, "clean_dir output_dir")
    add(profile, "input_path", _size_option)
    add(check_schema, "input_path")
    command = add(voxelize, "input_path output_dir", _size_option)
    command.add_argument(
        "--trust-schema",
        action="store_true",
        help="save the pass that checks the input's fields",
    )
    add(objects, "point_dir output_dir", _rule_options)
    add(run_all, "upload_dir output_dir", _cap_option, _rule_options)
    command = add(
        stream_voxels,
        "output_dir",
        _broker_options,
        _stream_options,
        _size_option,
        _rule_options,
    )
    command.add_argument("--raw-topic", default=POINT_TOPIC, help="default %(default)s")
    add(stream_quality, "point_dir output_dir", _stream_options, _rule_options)
    add(stream_dedupe, "point_dir output_dir", _stream_options)
    add(stream_times, "point_dir output_dir quarantine_dir", _stream_options)
    add(
        stream_frames, "point_dir header_dir output_dir", _stream_options, _rule_options
    )
    add(stream_sessions, "header_dir output_dir", _stream_options)
    command = add(query, "data_dir")
    command.add_argument(
        "name",
        choices=sorted(_discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    command.add_argument(
        "--output-dir", help="write the result as Parquet instead of showing it"
    )
    return parser
