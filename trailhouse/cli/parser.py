"""The command's arguments. They are checked before Spark starts; bad ones exit with status 2."""

import argparse
from collections.abc import Callable, Sequence

from trailhouse.cli import commands
from trailhouse.jobs.hot_tables import HOT_DAYS
from trailhouse.periods import Day, Hour, UsageError, parse_instant
from trailhouse.plans import get_all_runs
from trailhouse.session import build_session
from trailhouse.sources.results import FORMAT_OPTIONS
from trailhouse.streaming.launch import MAX_BYTES_PER_TRIGGER

_OPTIONS = {
    "--raw": {
        "required": True,
        "help": "the folder that holds the YYYY/MM/DD/HH drops",
    },
    "--tables": {"required": True, "help": "the folder that holds the stored tables"},
    "--database": {
        "required": True,
        "help": "the catalog database to name the tables in",
    },
    "--allow": {
        "type": lambda text: text.split(","),
        "help": "permitted actions, as a,b,c",
    },
    "--results": {
        "help": "a folder to export the result to; without it, the first rows are shown"
    },
    "--format": {
        "choices": FORMAT_OPTIONS,
        "default": "parquet",
        "help": "of the export",
    },
    "--as-of": {"type": parse_instant, "help": "an ISO time; the default is now"},
    "--buckets": {"type": int, "default": 32, "help": "for a new table"},
    "--hot-days": {"type": int, "default": HOT_DAYS, "help": "how long facts stay hot"},
    "--once": {
        "action": "store_true",
        "help": "stop when all that has arrived is done",
    },
    "day": {"type": Day.parse, "help": "the arrival day, as YYYY-MM-DD"},
    "first": {"type": Day.parse, "help": "the first arrival day, as YYYY-MM-DD"},
    "last": {"type": Day.parse, "help": "the last arrival day, included"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv`` names."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        _validate_args(args)
    except UsageError as error:
        parser.error(str(error))
    args.command(build_session(f"trailhouse {args.command.__name__}"), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trailhouse",
        description="Load, check, report and alert on web activity events.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *options: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    output = ("--results", "--format")
    load = add(commands.load, "--raw", "--tables")
    load.add_argument(
        "hour", nargs="*", metavar="YYYY MM DD HH", help="the arrival hour"
    )
    load.add_argument(
        "--through", type=Hour.parse, metavar="YYYY/MM/DD/HH", help="a last hour"
    )
    add(commands.backfill, "--raw", "--tables", "first", "last")
    zones = add(commands.zones, "--raw", "--tables", "--allow", "--database")
    zones.add_argument(
        "since", type=Day.parse, help="the first arrival day, as YYYY-MM-DD"
    )
    merge = add(commands.merge, "--tables", "--allow")
    merge.add_argument(
        "events", help="a Parquet table of raw events with their arrival hour"
    )
    add(commands.replay, "--tables", "--allow")
    add(commands.repair_users, "--tables")
    compact = add(commands.compact, "--tables", "first", "last")
    compact.add_argument(
        "--stream", choices=("facts", "alerts"), help="compact this job's table"
    )
    register = add(commands.register, "--raw", "--tables", "--database")
    register.add_argument(
        "--hour", type=Hour.parse, help="only this YYYY/MM/DD/HH and its day"
    )
    add(commands.hot_load, "--tables", "--database", "--buckets", "first", "last")
    add(
        commands.hot_refresh, "--tables", "--database", "--buckets", "--hot-days", "day"
    )
    add(commands.tier, "--database", "--as-of", "--hot-days")
    add(commands.summarise, "--tables", "first", "last")
    add(commands.top_actions, "--raw", "day", *output)
    add(commands.daily_clicks, "--tables", "day", *output)
    add(commands.daily_activity, "--tables", "day", *output)
    engagement = add(commands.engagement, "--as-of", *output)
    source = engagement.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="read the stored tables in this folder")
    source.add_argument("--database", help="read the hot tables of this database")
    stream = add(commands.stream, "--raw", "--tables", "--allow", "--once")
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=MAX_BYTES_PER_TRIGGER,
        help="of drops per batch",
    )
    notices = add(commands.notices, "--raw", "--tables", "--once")
    notices.add_argument(
        "--bucket", required=True, help="the bucket that the RAW folder lies in"
    )
    notices.add_argument("--notice-format", choices=("json", "parquet"), default="json")
    notices.add_argument(
        "notices", help="the folder in which the store's notifications arrive"
    )
    add(commands.retry_alerts, "--tables")
    run = add(commands.run, *output)
    run.add_argument(
        "name", choices=get_all_runs(), metavar="name", help="one of: %(choices)s"
    )
    run.add_argument("data_dir", help="the folder of input tables")
    return parser


def _validate_args(args: argparse.Namespace) -> None:
    """The rules that span several arguments."""
    if args.command is commands.load:
        args.first = Hour.from_args(args.hour)
        args.last = args.through or args.first
    if "last" in args and args.last < args.first:
        raise UsageError("the range ends before it starts")
    if (
        min(getattr(args, name, 1) for name in ("buckets", "hot_days", "batch_bytes"))
        < 1
    ):
        raise UsageError("counts and sizes must be positive")
    checks_actions = args.command in (commands.zones, commands.merge, commands.replay)
    if (
        checks_actions or getattr(args, "job", None) == "checked-facts"
    ) and not args.allow:
        raise UsageError("--allow is required for this job")
