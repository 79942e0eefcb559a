"""Test the command-line workflow from raw files to predictions. All files are synthetic."""

import random

import pyarrow.parquet as pq

from offblock import cli


def test_list_command_prints_reports_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        "outage" in descriptions["weather_gaps"]
        and "stream_weather_upsert" in descriptions
    )
