"""Entry point for `python -m hireloom`."""

from hireloom.cli import main

if __name__ == "__main__":
    main()
