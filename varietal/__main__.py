"""Entry point for ``python -m varietal`` and spark-submit."""

from varietal.cli import main

if __name__ == "__main__":
    main()
