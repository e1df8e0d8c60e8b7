"""The command line: profile a table, prepare it, compare classifiers on it, or score it."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Mapping, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from twofold.models.classifiers import CLASSIFIERS
from twofold.models.release import score_with_saved_model
from twofold.operators.encoding import NotBinaryError
from twofold.session import build_session
from twofold.settings import InvalidSettingsError, ModelSettings, SplitSettings
from twofold.sources.files import load, publish_all
from twofold.sources.filesystem import require_new_folder
from twofold.workflows.comparison import compare_classifiers
from twofold.workflows.exploration import explore
from twofold.workflows.preparation import prepare_in_stages


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, write its tables under ``--output`` and print a preview of each."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("twofold").setLevel(logging.INFO)
    try:
        tables = args.run(
            build_session(f"twofold {args.command}", args.master, dict(args.conf)), args
        )
    except (InvalidSettingsError, NotBinaryError, FileExistsError) as error:
        parser.exit(2, f"twofold: {error}\n")
    for name, df in tables.items():
        print(name)
        preview_df = df.orderBy("position") if "position" in df.columns else df
        preview_df.show(args.preview, truncate=40)


def _run_profile(
    spark: SparkSession, args: argparse.Namespace
) -> Mapping[str, DataFrame]:
    require_new_folder(spark, args.output)
    exploration = explore(
        _load_source(spark, args), args.id, args.target, dict(args.role)
    )
    return publish_all(exploration.reports(), f"{args.output}/reports")


def _run_prepare(
    spark: SparkSession, args: argparse.Namespace
) -> Mapping[str, DataFrame]:
    split_settings = _settings(SplitSettings, args)
    return prepare_in_stages(
        spark,
        lambda: _load_source(spark, args),
        args.id,
        args.target,
        args.output,
        split_settings,
        dict(args.role),
    )


def _run_compare(
    spark: SparkSession, args: argparse.Namespace
) -> Mapping[str, DataFrame]:
    require_new_folder(spark, args.output)
    run = compare_classifiers(
        spark,
        args.source,
        args.format,
        args.id,
        args.target,
        _settings(SplitSettings, args),
        _settings(ModelSettings, args),
        role_overrides=dict(args.role),
        read_options=dict(args.option),
        classifiers=[
            classifier
            for classifier in CLASSIFIERS
            if classifier.short_name in args.models
        ],
        positive_label=args.positive_label,
    )
    reports = run.publish_reports(f"{args.output}/reports")
    for result in run.results:
        run.release(result.classifier.name).save(
            spark, f"{args.output}/models/{result.classifier.short_name}"
        )
    run.save_champion(f"{args.output}/models/champion")
    return reports


def _run_score(
    spark: SparkSession, args: argparse.Namespace
) -> Mapping[str, DataFrame]:
    require_new_folder(spark, args.output)
    return {
        "scores": score_with_saved_model(
            _load_source(spark, args), args.model, f"{args.output}/scores", args.keep
        )
    }


def _load_source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load(spark, args.source, args.format, **dict(args.option))


def _settings(settings_cls: type, args: argparse.Namespace):
    return settings_cls(
        **{field.name: getattr(args, field.name) for field in fields(settings_cls)}
    )


def _add_settings_arguments(
    parser: argparse.ArgumentParser, title: str, settings_cls: type
) -> None:
    """Add a CLI option for each field of a settings dataclass, using the field's default."""
    group = parser.add_argument_group(title)
    for field in fields(settings_cls):
        if isinstance(field.default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": int if field.default is None else type(field.default)}
        group.add_argument(
            f"--{field.name.replace('_', '-')}",
            default=field.default,
            help="default: %(default)s",
            **kwargs,
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    kv_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "source", help="a file, a folder or the name of a catalog table"
    )
    source.add_argument(
        "--format",
        default="csv",
        help="csv (default), parquet, orc, json, ... or table",
    )
    source.add_argument(
        "--option",
        metavar="NAME=VALUE",
        help="an option for Spark's reader",
        **kv_kwargs,
    )
    source.add_argument("--output", required=True, help="the folder for the results")
    source.add_argument(
        "--preview", type=int, default=40, help="rows to print of each result"
    )
    source.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    source.add_argument(
        "--conf", metavar="NAME=VALUE", help="a Spark setting", **kv_kwargs
    )

    modelling = argparse.ArgumentParser(add_help=False, parents=[source])
    modelling.add_argument(
        "--id", required=True, help="the column that identifies a row"
    )
    modelling.add_argument("--target", required=True, help="the column to predict")
    modelling.add_argument(
        "--role",
        metavar="COLUMN=ROLE",
        help="categorical, continuous or ignored",
        **kv_kwargs,
    )

    parser = argparse.ArgumentParser(prog="twofold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    profile = subparsers.add_parser(
        "profile", parents=[modelling], help="clean a table and report on it"
    )
    profile.set_defaults(run=_run_profile)

    prepare = subparsers.add_parser(
        "prepare", parents=[modelling], help="store each stage up to the model frame"
    )
    prepare.set_defaults(run=_run_prepare)
    _add_settings_arguments(prepare, "split", SplitSettings)

    compare = subparsers.add_parser(
        "compare", parents=[modelling], help="train, test and save the classifiers"
    )
    compare.set_defaults(run=_run_compare)
    short_names = [classifier.short_name for classifier in CLASSIFIERS]
    compare.add_argument(
        "--models", nargs="+", choices=short_names, default=short_names
    )
    compare.add_argument(
        "--positive-label",
        type=int,
        choices=(0, 1),
        default=0,
        help="0 is the commonest class",
    )
    _add_settings_arguments(compare, "split", SplitSettings)
    _add_settings_arguments(compare, "models", ModelSettings)

    score = subparsers.add_parser(
        "score", parents=[source], help="score new rows with a saved model"
    )
    score.set_defaults(run=_run_score)
    score.add_argument(
        "--model", required=True, help="a model folder written by compare"
    )
    score.add_argument(
        "--keep",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="columns to store beside the id",
    )
    return parser
