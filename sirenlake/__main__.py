"""Entry point for `python -m sirenlake` and for spark-submit."""

from sirenlake.cli import main

if __name__ == "__main__":
    main()
