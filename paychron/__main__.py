import sys

from paychron.cli import main

sys.exit(main())
