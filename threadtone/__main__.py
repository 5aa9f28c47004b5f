"""Entry point for ``python -m threadtone``."""

from threadtone.cli import main

if __name__ == "__main__":
    main()
