"""Map products: layers, rasters, tiles and density grids."""
