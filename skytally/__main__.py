"""Entry point for ``python -m skytally``."""

import sys

from skytally.cli import main

sys.exit(main())
