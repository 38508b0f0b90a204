"""Entry point for `python -m holdfast` and `spark-submit`."""

import sys

from holdfast.cli import main

if __name__ == "__main__":
    sys.exit(main())
