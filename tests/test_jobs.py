"""The job registry and the command-line runner."""

from __future__ import annotations

import os

from relata.__main__ import main


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(listed) and "normalize_transactions" in listed
