import os

# NumPy's idle OpenBLAS threads busy-wait and would compete with local Spark for CPU cores.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
