"""``python -m ledgerline``: run one job; see :mod:`ledgerline.cli`."""

import sys

from ledgerline.cli import main

sys.exit(main())
