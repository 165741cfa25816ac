import sys

from listinglens.cli import main

sys.exit(main())
