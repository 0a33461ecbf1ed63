"""Entry point for ``python -m kerbside`` and ``spark-submit``."""

import sys

from kerbside.cli import main

sys.exit(main())
