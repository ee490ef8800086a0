import sys

from partgraph.cli import main

sys.exit(main())
