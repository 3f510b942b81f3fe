import sys

from barsignals.cli import main

sys.exit(main())
