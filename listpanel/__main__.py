"""CLI entry point. Run ``python -m listpanel`` or pass this file to ``spark-submit``."""

from listpanel.cli import main

raise SystemExit(main())
