"""The reporting layer: customer metrics computed from silver."""
