"""Entry point for ``python -m spanpanel`` and ``spark-submit``."""

from spanpanel.cli import main

if __name__ == "__main__":
    main()
