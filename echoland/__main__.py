"""Entry point for ``python -m echoland`` and for spark-submit."""

import sys

from echoland.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
