"""Entry point for `python -m pricelever`."""

import sys

from pricelever.cli import main

if __name__ == "__main__":
    sys.exit(main())
