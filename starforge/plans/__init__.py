"""Models and analyses of the warehouse, composed from the operators."""
