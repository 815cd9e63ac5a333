"""Reading and writing the pipeline's layers: input tables, Bronze, Silver and Gold."""
