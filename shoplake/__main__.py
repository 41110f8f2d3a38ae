"""Entry point for `python -m shoplake <command>`. Can also be run as a `spark-submit` script."""

import sys

from shoplake.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
