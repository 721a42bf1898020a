"""Command line: ``python -m floorcast train --input PATH --output ROOT [--cutoff YYYY-MM-DD]``."""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from floorcast.config import DEFAULT
from floorcast.plans.model import run_training
from floorcast.session import build_session, shared_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="floorcast")
    sub = parser.add_subparsers(dest="command", required=True)
    train = sub.add_parser("train", help="train the reserve-price model and publish the run")
    train.add_argument("--input", required=True, help="auction rows")
    train.add_argument("--format", choices=["parquet", "csv"], default="parquet",
                       help="CSV needs a header; its columns are matched by name")
    train.add_argument("--output", required=True, help="output root for models, runs and scored rows")
    train.add_argument("--cutoff", default=DEFAULT.cutoff.isoformat(), help="first report day of the test period")
    train.add_argument("--trees", type=int, default=250)
    train.add_argument("--depth", type=int, default=6)
    train.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings",
                       help="another boosting setting: learning_rate, max_bin or random_state; may be repeated")
    train.add_argument("--fit-scope", choices=["kept", "train"], default="kept",
                       help="fit trimming, encoders and scalers on all kept rows or on train-period rows only")
    args = parser.parse_args(argv)
    try:
        settings = {name: float(value) for name, value in (s.split("=", 1) for s in args.settings)}
    except ValueError:
        parser.error("--set takes NAME=VALUE with a number as value")
    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    try:
        shared_dir(spark)
    except RuntimeError as err:
        parser.error(f"{err} (e.g. --conf spark.checkpoint.dir=...)")
    run_training(spark, args.input, args.output, dt.date.fromisoformat(args.cutoff),
                 {"n_estimators": args.trees, "max_depth": args.depth, **settings}, fit_scope=args.fit_scope,
                 input_format=args.format).show(5)


if __name__ == "__main__":
    main()
