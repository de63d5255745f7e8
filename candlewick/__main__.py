"""``python -m candlewick``: run one job from the command line."""

import sys

from candlewick.cli import main

sys.exit(main())
