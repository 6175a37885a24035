"""Entry point for ``python -m shelfprice`` and ``spark-submit shelfprice/__main__.py``."""

import sys

from shelfprice.cli import main

sys.exit(main())
