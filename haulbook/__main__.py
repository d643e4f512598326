"""CLI entry point for ``python -m haulbook`` and spark-submit."""

from haulbook.cli import main

raise SystemExit(main())
