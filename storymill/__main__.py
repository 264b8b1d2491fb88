import sys

from storymill.cli import main

sys.exit(main())
