"""Entry point for ``python -m storypulse`` and ``spark-submit``."""

from storypulse.cli import main

if __name__ == "__main__":
    main()
