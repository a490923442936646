"""Raw inputs: the stored raw tables, CSV loading and schema drift handling."""
