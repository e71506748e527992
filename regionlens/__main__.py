"""Entry point for ``python -m regionlens`` and ``spark-submit``."""

from regionlens.cli import main

if __name__ == "__main__":
    main()
