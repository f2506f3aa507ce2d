import sys

from scanmill.cli import main

sys.exit(main())
