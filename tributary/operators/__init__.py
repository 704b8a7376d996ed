"""DataFrame -> DataFrame transforms. Each works on a batch or a streaming DataFrame unless it says otherwise."""
