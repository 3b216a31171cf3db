"""CLI entry point: run `python -m tierlake`, or pass this file to `spark-submit`."""

import sys

from tierlake.cli import main

sys.exit(main())
