"""``python -m gantry``: the command line of ``gantry.plans.cli``."""

from gantry.plans.cli import main

main()
