"""Model definitions and the matrix operations that tasks apply to each batch of rows."""
