import sys

from kerbside.llm.cli import main

sys.exit(main())
