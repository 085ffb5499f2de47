import sys

from millwright.cli import main

sys.exit(main())
