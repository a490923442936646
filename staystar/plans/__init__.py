"""The warehouse models (silver, history, fact, marts, analyses) and the jobs that run them."""
