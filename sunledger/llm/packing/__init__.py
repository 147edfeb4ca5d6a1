"""Pack documents into fixed-length token sequences, keeping similar documents adjacent."""
