"""Table-level operators over the register, the readings and their feeds."""
