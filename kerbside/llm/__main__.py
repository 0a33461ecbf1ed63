"""Entry point for ``python -m kerbside.llm``."""

import sys

from kerbside.llm.cli import main

sys.exit(main())
