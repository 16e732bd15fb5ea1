-- uses: _fit_lines
SELECT config, grp, n, slope, intercept FROM _fit_lines WHERE scope = 'all'
