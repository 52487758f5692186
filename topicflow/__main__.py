"""Run one named job and write its result as Parquet.

    python -m topicflow <job> <tables_dir> <output_dir> [--master local[8]] [--param name=value ...]

``<job>`` is a function name from ``topicflow.plans`` (e.g. ``trade_feed_vwap``,
``consumer_lag``); ``--param`` values are passed as keyword arguments (ints and
floats are converted).  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ["log_reports", "consumer_reports", "trade_reports", "outbox_jobs", "payload_jobs", "stream_jobs",
           "recovery_reports", "republish_jobs", "rebalance_jobs", "state_jobs", "sketch_reports", "models"]


def jobs() -> dict:
    found = {}
    for m in MODULES:
        mod = importlib.import_module(f"topicflow.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = "DataFrame" in str(sig.return_annotation)
            if (fn.__module__ == mod.__name__ and not name.startswith("_") and returns_frame
                    and list(sig.parameters)[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="topicflow")
    ap.add_argument("job", nargs="?")
    ap.add_argument("tables_dir", nargs="?")
    ap.add_argument("output_dir", nargs="?")
    ap.add_argument("--master")
    ap.add_argument("--param", action="append", default=[])
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    from topicflow.session import build_session
    spark = build_session(f"topicflow-{args.job}", master=args.master)
    params = dict(p.split("=", 1) for p in args.param)
    df = table[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    df.write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
