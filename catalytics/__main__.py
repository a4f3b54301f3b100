"""CLI entry point for ``python -m catalytics`` and ``spark-submit``."""

from catalytics.cli import main

raise SystemExit(main())
