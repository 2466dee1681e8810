"""Column builders shared by the operators: text normalisation, rendering and JSON helpers."""
