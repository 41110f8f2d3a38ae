"""Command-line interface with one subcommand per job and one option per job parameter."""
