"""CLI entry point. Run with `python -m vigilake` or pass this file to `spark-submit`."""

import sys

from vigilake.cli import main

sys.exit(main())
