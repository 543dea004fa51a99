"""Entry point for ``python -m gleanery`` and ``spark-submit gleanery/__main__.py``."""

import sys

from gleanery.cli import main

sys.exit(main())
